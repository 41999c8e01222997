"""User event jobs: reports, streaming counts and table maintenance."""
