"""Standard sales reports and named views."""
