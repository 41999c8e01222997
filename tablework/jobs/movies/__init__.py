"""Movie rating jobs: reports, dataset splits, recommenders and clustering."""
