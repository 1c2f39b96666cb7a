"""Entry point. Run with `python -m matinee`, or pass this file to `spark-submit`."""

from matinee.cli import main

if __name__ == "__main__":
    main()
