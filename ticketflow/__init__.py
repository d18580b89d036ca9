"""Support-ticket triage and prompt A/B evaluation on Spark: cleaning, sampling, model runs, metrics, streams."""
