"""The large-order classifier, its features and evaluation, and buyer segmentation."""
