"""Operators: DataFrame-in, DataFrame-out jobs of the league data chain."""
