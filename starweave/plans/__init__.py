"""Table builds, reports and the nightly star build, each also runnable over a folder of extracts."""
