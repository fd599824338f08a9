"""Models fitted to the staged data: risk, sectors, segments, forecasts and text embeddings."""
