"""Writers and table loading."""
