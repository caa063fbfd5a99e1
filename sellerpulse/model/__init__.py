"""The churn model: stratified assignment, minority oversampling, boosted trees, tree Shapley values."""
