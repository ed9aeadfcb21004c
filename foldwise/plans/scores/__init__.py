"""Reports on logged classifier scores and predictions."""
