from linelytics.cli import main

main()
