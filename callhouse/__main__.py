"""Entry point for `python -m callhouse` and `spark-submit`."""

from callhouse.cli import main

if __name__ == "__main__":
    main()
