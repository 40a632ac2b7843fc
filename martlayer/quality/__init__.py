"""Data-quality rules, statistic baselines, check evaluation and the check runner."""
