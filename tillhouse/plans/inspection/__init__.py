"""Individual load steps run in isolation, for debugging why a row did or did not reach the data mart."""
