"""Models trained on valid sales. Training is distributed and uses each model's full history."""
