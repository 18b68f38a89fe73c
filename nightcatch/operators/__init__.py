"""Generic, skew-tolerant DataFrame operators that take column names and are independent of the form schemas."""
