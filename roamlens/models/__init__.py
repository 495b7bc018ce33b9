"""Models trained on events and evaluated on held-out days."""
