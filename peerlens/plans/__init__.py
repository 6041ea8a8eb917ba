"""Multi-step jobs: the account profile and the look-alike pipeline."""
