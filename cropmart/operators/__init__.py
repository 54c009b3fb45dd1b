"""Generic DataFrame operators not built into Spark. All are exact and avoid sending a hot key to a single task."""
