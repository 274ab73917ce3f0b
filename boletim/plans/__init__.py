"""School-record jobs: staging, outcomes, marts, checks, exploration, refreshes."""
