"""Build, validate and run dataflow specs."""
