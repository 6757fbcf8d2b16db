"""Table operators that transform DataFrames and datasets or fit statistics on them."""
