"""DataFrame -> DataFrame operators: trends, quality checks, views, quotes, summaries."""
