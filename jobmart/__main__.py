from jobmart.cli import main

main()
