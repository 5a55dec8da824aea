"""Column expressions shared by the jobs: rounding, text, plates, dates, authors, HTML."""
