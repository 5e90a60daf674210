"""Models trained on accounting data. Each job saves its model, results and evaluation metrics."""
