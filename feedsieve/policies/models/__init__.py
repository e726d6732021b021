"""Jobs that train on accepted records to detect or fix errors that no validation rule covers."""
