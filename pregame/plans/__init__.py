"""Named jobs: each composes operators into a table, report, check or model result."""
