"""Structured Streaming versions of the popularity jobs."""
from tillpop.streaming.trends import (
    read_weekly_popularity,
    run_late_purchase_stream,
    run_weekly_popularity_stream,
    trending_products,
)

__all__ = [
    
    
    
    
    "read_weekly_popularity", "run_late_purchase_stream", "run_weekly_popularity_stream",
    "trending_products",
]
