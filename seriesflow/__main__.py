"""Entry point for `python -m seriesflow` and `spark-submit`."""

from seriesflow.cli import main

if __name__ == "__main__":
    main()
