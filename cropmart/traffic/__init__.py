"""Query service log analysis: client traffic, admission decisions and usage costs."""
