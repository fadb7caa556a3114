"""Entry point for `python -m riskframe` and `spark-submit`."""

from riskframe.cli import main

if __name__ == "__main__":
    main()
