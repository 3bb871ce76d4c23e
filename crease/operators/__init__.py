"""Relational operators over the league store: DataFrame in, DataFrame out."""
