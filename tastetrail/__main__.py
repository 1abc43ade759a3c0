from tastetrail.cli import main

main()
