"""DataFrame operators: flattening, reports, analyses, sketches and quality checks."""
