"""Jobs that wire operators, sources and sinks into runnable lake refreshes and reports."""
