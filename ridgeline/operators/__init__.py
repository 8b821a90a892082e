"""DataFrame operators shared by the jobs: statistics, ranking, features, models and metrics."""
