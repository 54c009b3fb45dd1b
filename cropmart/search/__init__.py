"""Natural-language search over the data dictionary, and routing of questions to lookups."""
