from recohort.cli import main

main()
