"""Jobs and reports, with one module per subject area."""
