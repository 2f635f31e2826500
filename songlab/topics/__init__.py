"""Topic models over artist terms: fitting, inference and applying saved models."""
