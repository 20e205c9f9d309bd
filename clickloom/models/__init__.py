"""User segmentation and click models: parameters, training and inference on Spark."""
