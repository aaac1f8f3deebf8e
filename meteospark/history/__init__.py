"""Jobs that load, reconcile and correct historical readings."""
