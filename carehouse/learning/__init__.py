"""Models trained on warehouse data: note coding, claim risk, member segmentation and demand forecasting."""
