"""Feature engineering: state fitted on training trips and the projection that computes features."""
