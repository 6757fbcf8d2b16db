"""Run a job with `python -m sievefold` or `spark-submit sievefold/__main__.py`."""

from sievefold.cli import main

if __name__ == "__main__":
    main()
