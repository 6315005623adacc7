"""Alternative fill and order benchmarks to the book at the trade's rounded second."""
