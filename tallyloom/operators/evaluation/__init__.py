"""Model evaluation, model selection and decision boundary mapping."""
