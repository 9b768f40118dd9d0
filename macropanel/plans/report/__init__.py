"""Real-rate report pipeline: build a monthly panel, compute real rates and publish four datasets."""
