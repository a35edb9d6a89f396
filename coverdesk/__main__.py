"""Entry point for `python -m coverdesk` and for `spark-submit`."""

from coverdesk.cli import main

if __name__ == "__main__":
    main()
