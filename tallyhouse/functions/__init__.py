"""Row-wise expressions: periods, typed values, text and coordinates."""
