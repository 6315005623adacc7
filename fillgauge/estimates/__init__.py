"""Statistical estimates: fitted effects, robust baselines, confidence intervals, samples and sketches."""
