from spendlake.cli import main

main()
