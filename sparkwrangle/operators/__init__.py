"""Table operators: DataFrame-in, DataFrame-out building blocks used by the jobs in ``plans``."""
