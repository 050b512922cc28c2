"""Jobs: compositions of sources, operators and sinks, one function per job."""
