from apptally.cli import main

main()
