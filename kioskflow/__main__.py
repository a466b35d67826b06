"""Entry point for `python -m kioskflow` and for `spark-submit`."""

from kioskflow.cli import main

if __name__ == "__main__":
    main()
