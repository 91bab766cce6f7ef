"""Entry point for `python -m celltally` and `spark-submit`."""

from celltally.cli import main

if __name__ == "__main__":
    main()
