"""Member and sales reports over the transaction table."""
