"""Jobs that build, load, heal, test and publish the bridge activity table."""
