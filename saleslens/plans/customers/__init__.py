"""Customer reports. The shared guest account counts as a customer and is by far the largest."""
