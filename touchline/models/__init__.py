"""MLlib models. All predictions are out-of-sample: no row is scored by a model trained on its label."""
