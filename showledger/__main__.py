"""Entry point for `python -m showledger` and `spark-submit`."""

from showledger.cli import main

if __name__ == "__main__":
    main()
