"""Writers for the lake's datasets and reports."""
