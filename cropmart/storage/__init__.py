"""Table storage: input directories, the warehouse, scratch space and the serving database."""
