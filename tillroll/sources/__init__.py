"""Where records come from and go to: landing files, dimensions, tables, sinks."""
