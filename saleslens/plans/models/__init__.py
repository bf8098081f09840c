"""Models fitted to the payment history."""
