"""Full-application jobs: end-to-end run, restart recovery and connector delivery."""
