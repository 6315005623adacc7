"""Data-quality audits that detect input problems and measure their impact on report completeness and accuracy."""
